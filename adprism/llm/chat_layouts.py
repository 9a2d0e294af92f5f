"""Normalize prompt, instruction and message records of various layouts to canonical turns, without UDFs.

A record's nested field paths are hashed into a schema fingerprint, which selects the layout used to parse it. Only
paths required by at least one layout are hashed, so metadata fields and field order do not affect the result.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from adprism.llm.expressions import bind, literal_map


@dataclass(frozen=True)
class Turn:
    """Reads a single `role` turn by joining the texts at `path` and `extra_paths` with blank lines.

    An `optional` turn is omitted if its text is empty.
    """

    role: str
    path: str
    extra_paths: tuple[str, ...] = ()
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def read(self, record: Column) -> Column:
        parts = (
            F.nullif(_get_text_at(record, path), F.lit(""))
            for path in (self.path, *self.extra_paths)
        )
        turns = F.array(
            F.struct(
                F.lit(self.role).alias("role"),
                F.concat_ws("\n\n", *parts).alias("text"),
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Reads one turn per element of the array at `path`, using the fields named by `role` and `text`.

    The text may also be an array of parts, whose `part_text` fields are concatenated.
    """

    path: str
    role: str
    text: str
    part_text: str = "text"

    def required_paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            parts = F.transform(
                _get_array_at(message, self.text),
                lambda part: _get_text_at(part, self.part_text),
            )
            text = F.coalesce(F.array_join(parts, ""), _get_text_at(message, self.text))
            return F.struct(
                _get_text_at(message, self.role).alias("role"), text.alias("text")
            )

        return F.transform(_get_array_at(record, self.path), to_turn)


Layout = Sequence[Turn | Messages]

_SYSTEM = Turn("system", "system", optional=True)

# Layouts commonly used by public fine-tuning datasets.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", role="role", text="content")),
    "conversations": (_SYSTEM, Messages("conversations", role="from", text="value")),
    "turns": (_SYSTEM, Messages("turns", role="role", text="text")),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", ("input",)),
        Turn("assistant", "output"),
    ),
    "instruction_response": (
        _SYSTEM,
        Turn("user", "instruction", ("context",)),
        Turn("assistant", "response"),
    ),
    "prompt_response": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")),
    "prompt_completion": (
        _SYSTEM,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ),
    "question_answer": (_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")),
}

# Maps role aliases to canonical role names.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


def normalize_turns(
    record: Column,
    layouts: Mapping[str, Layout] = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
    role_aliases: Mapping[str, str] = ROLE_ALIASES,
) -> Column:
    """Return a struct of the record's `fingerprint`, its `layout` name and its `turns` as (role, text).

    `record` must be a variant: use `try_parse_json` for JSON text or `to_variant_object` for a struct.
    Null roles and texts become empty strings. If the record is null, matches no layout or matches several,
    its layout and turns are null, unless `pinned` maps its fingerprint to a layout name.
    """
    paths_by_layout = {
        name: set().union(*(reader.required_paths() for reader in readers))
        for name, readers in layouts.items()
    }
    required_paths = sorted(set().union(*paths_by_layout.values()))
    layout_by_fingerprint = literal_map(
        {fingerprint(paths): name for name, paths in paths_by_layout.items()}
        | dict(pinned or {})
    )
    depth = max(path.count(".") + path.count("[]") + 1 for path in required_paths)

    def with_canonical_role(turn: Column) -> Column:
        canonical_role = F.try_element_at(literal_map(role_aliases), turn["role"])
        return turn.withField("role", F.coalesce(canonical_role, turn["role"]))

    def parse_record(value: Column, digest: Column) -> Column:
        layout = F.try_element_at(layout_by_fingerprint, digest)
        branches = [
            F.when(
                layout == name, F.concat(*(reader.read(value) for reader in readers))
            )
            for name, readers in layouts.items()
        ]
        turns = F.transform(F.coalesce(*branches), with_canonical_role)
        return F.struct(
            digest.alias("fingerprint"), layout.alias("layout"), turns.alias("turns")
        )

    def fingerprint_and_parse(value: Column) -> Column:
        present_paths = F.array_intersect(
            F.lit(required_paths), field_paths(value, depth)
        )
        return bind(
            F.md5(F.array_join(present_paths, "\n")),
            lambda digest: parse_record(value, digest),
        )

    return bind(record, fingerprint_and_parse)


def fingerprint(paths: Iterable[str]) -> str:
    """Return the schema fingerprint of records that have exactly this subset of the layouts' required paths."""
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def field_paths(record: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, such as `messages[].role`, up to `depth` nested objects or arrays."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda field: make_node(
                    F.concat_ws(".", path, field["key"]), field["value"]
                ),
            ),
            F.transform(
                items, lambda item: make_node(F.concat_ws("", path, F.lit("[]")), item)
            ),
            F.array(),
        )

    def get_descendant_paths(nodes: Column, levels: int) -> Column:
        def collect_paths(children: Column) -> Column:
            child_paths = F.array_distinct(children["path"])
            return (
                F.concat(child_paths, get_descendant_paths(children, levels - 1))
                if levels > 1
                else child_paths
            )

        return bind(F.flatten(F.transform(nodes, get_children)), collect_paths)

    return get_descendant_paths(
        F.array(make_node(F.lit(None).cast("string"), record)), depth
    )


def _get_text_at(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


def _get_array_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")
