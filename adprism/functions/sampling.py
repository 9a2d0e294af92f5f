"""Deterministic pseudo-random values derived from row keys, stable across repartitioning and task retries."""


def seeded_hash(seed: int, *keys: str) -> str:
    return f"xxhash64({seed}L, {', '.join(keys)})"


def seeded_uniform(seed: int, *keys: str) -> str:
    """Return a deterministic, uniformly distributed value in (0, 1]."""
    return f"(shiftrightunsigned({seeded_hash(seed, *keys)}, 11) + 1) / {2**53}"
