"""DuckDB SQL reference implementations of the exact corpus queries, run on the input tables to validate results."""

from pathlib import Path

COLLOCATIONS = Path(__file__).with_name("collocations.sql").read_text("utf-8")
EXACT_TOP_K = Path(__file__).with_name("exact_top_k.sql").read_text("utf-8")
NEAR_DUPLICATES = Path(__file__).with_name("near_duplicates.sql").read_text("utf-8")
