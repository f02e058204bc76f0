"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from churnlab.functions.missing import is_missing, is_finite_number, is_usable_value
from churnlab.functions.hashing import md5_bucket, split_of_bucket
from churnlab.functions.numeric import round_half_even, safe_ratio

__all__ = [
    "is_missing", "is_finite_number", "is_usable_value",
    "md5_bucket", "split_of_bucket", "round_half_even", "safe_ratio",
]
