"""Deterministic entity-level sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_BUCKETS = 2**32


def sample_entities(history: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for approximately `fraction` of the entities, without a shuffle.

    Selection depends only on the id and the seed. It is consistent across histories and runs, so
    a snapshot of sampled histories equals the full snapshot filtered to the sampled entities.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    # Cast to string so an id hashes to the same bucket whether it is stored in 32 or 64 bits.
    bucket = pmod(xxhash64(lit(seed), col("id").cast("string")), lit(_HASH_BUCKETS))
    return history.filter(
        col("id").isNotNull() & (bucket < int(fraction * _HASH_BUCKETS))
    )
