"""Column expressions for exact money, guarded arithmetic and information measures.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry at most two decimals; quantities are whole numbers.
PRICE_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(12,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_cost(price: Column | str, quantity: Column | str) -> Column:
    """price × quantity as an exact decimal; null when either input is null."""
    return col_(price).cast(PRICE_TYPE) * col_(quantity).cast(QUANTITY_TYPE)


def null_if_zero_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.when(den != 0, num / den)


def clamp_unit(c: Column) -> Column:
    """Clamp to [-1, 1], keeping null as null (least/greatest would not)."""
    return F.when(c > 1, F.lit(1.0)).when(c < -1, F.lit(-1.0)).otherwise(c)


def angle_degrees(cosine: Column) -> Column:
    """Angle in degrees for a cosine, clamped to [-1, 1] first."""
    return F.degrees(F.acos(clamp_unit(cosine)))


def binary_entropy(n: Column | str, n_pos: Column | str) -> Column:
    """Entropy in bits of a two-class set with n rows and n_pos positives.

    A pure set and an empty set both have entropy 0; the guard keeps log2 away
    from 0, where Spark returns null.
    """
    n, n_pos = col_(n), col_(n_pos)
    p = n_pos / n
    q = (n - n_pos) / n
    return (F.when((n_pos > 0) & (n_pos < n), -p * F.log2(p) - q * F.log2(q))
            .otherwise(F.lit(0.0)))


def seeded_hash_percent(seed: int, key: Column | str) -> Column:
    """A stable 0..99 value from md5('<seed>:<key>'): first 8 hex digits, unsigned, mod 100.

    Depends only on the key, never on partitioning or row order, so a split
    built from it is the same on every run and every cluster size.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def seeded_train_flag(seed: int, key: Column | str, train_percent: int = 70) -> Column:
    """True for rows that go to training in a seeded, key-hashed split."""
    return seeded_hash_percent(seed, key) < train_percent
