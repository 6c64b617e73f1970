"""Standard normal distribution function as a Spark column expression.

Spark SQL has no ``erf``.  This is the double-precision rational
approximation of Hart (1968) in the form given by West (2005), "Better
approximations to cumulative normal functions": accurate to about 1e-15
absolute over the real line, evaluated as plain arithmetic inside codegen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients of Hart's rational function,
# highest power first (published constants).
_NUM = [0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
        112.079291497871, 221.213596169931, 220.206867912376]
_DEN = [0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
        296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]
_SQRT_2PI = 2.506628274631


def _horner(coeffs, z: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * z + F.lit(c)
    return acc


def normal_cdf(x) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    z = F.abs(x)
    e = F.exp(-z * z / 2.0)
    central = e * _horner(_NUM, z) / _horner(_DEN, z)
    cf = z + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = z + F.lit(k) / cf
    tail = e / cf / F.lit(_SQRT_2PI)
    lower = (F.when(z > 37.0, F.lit(0.0))
             .when(z < 7.07106781186547, central)
             .otherwise(tail))
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x > 0, F.lit(1.0) - lower).otherwise(lower)


def normal_values(x: np.ndarray) -> np.ndarray:
    """The same function of an array, for use inside pandas stages."""
    z = np.abs(x)
    e = np.exp(-z * z / 2)
    cf = z + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = z + k / cf
    near = np.minimum(z, 8.0)  # the rational form is only used up to about 7
    lower = np.where(z < 7.07106781186547, e * np.polyval(_NUM, near) / np.polyval(_DEN, near), e / cf / _SQRT_2PI)
    return np.where(x > 0, 1 - lower, lower)
