"""Deterministic hashing: unsigned hash buckets and seeded uniforms.

Random draws in this library come from hashes of their keys, never from
``rand()``, so a result depends only on the seed and the data, not on how the
data is partitioned or ordered, and a recomputed task gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and feeds each argument's hash in as the
# seed of the next one.  This long hashes to exactly 0 under seed 42, so putting
# it first makes the following argument hashed with seed 0, the common default.
SEED_ZERO_PREFIX = -365884300664092260

_TWO_POW_53 = float(2**53)


def xxhash64_seed0_uint32(user_id) -> Column:
    """Signed xxHash64 (seed 0) of an ID taken as a 4-byte little-endian unsigned integer.

    IDs must lie in [0, 2^32); values at or above 2^31 are wrapped to the
    equal 32-bit pattern before hashing.
    """
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    uid = uid.cast("long")
    as_int = F.when(uid >= F.lit(2**31), uid - F.lit(2**32)).otherwise(uid).cast("int")
    return F.xxhash64(F.lit(SEED_ZERO_PREFIX), as_int)


def unsigned_mod(signed_hash: Column, n: int) -> Column:
    """The signed 64-bit hash read as unsigned, modulo ``n``."""
    wrap = pow(2, 64, n)
    return (
        (F.pmod(signed_hash, F.lit(n)) + F.when(signed_hash < 0, F.lit(wrap)).otherwise(F.lit(0)))
        % F.lit(n)
    ).cast("int")


def hash_bucket(user_id, buckets: int = 50) -> Column:
    """Bucket 0..buckets-1 of a user: unsigned seed-0 xxHash64 of the 32-bit ID, modulo ``buckets``."""
    return unsigned_mod(xxhash64_seed0_uint32(user_id), buckets)


def uniform(seed: int, *keys) -> Column:
    """A uniform double in [0, 1) determined by the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
