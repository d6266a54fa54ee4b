"""CRC-32 arithmetic for checksumming the chunks of a text independently.

The CRC of a concatenation is the XOR of its chunks' CRCs, each multiplied by x to the power of the
number of bits that follow the chunk, modulo the CRC polynomial.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The IEEE 802.3 polynomial and x**8 (one byte), with the coefficient of x**0 in the highest bit.
POLYNOMIAL = np.uint32(0xEDB88320)
BYTE_SHIFT_FACTOR = np.uint32(1 << 23)

# The polynomial is primitive, so shifting a chunk by this many bytes is a no-op.
PERIOD = 2**32 - 1


def crc32_contribution(crc: Column | str, bytes_after: Column | str) -> Column:
    """Return a chunk's XOR contribution to the CRC of the full text."""

    def shift_crcs(crcs: pa.Array, byte_counts: pa.Array) -> pa.Array:
        contributions = crcs.to_numpy().astype(np.uint32)
        remaining = byte_counts.to_numpy()
        factor = BYTE_SHIFT_FACTOR
        while remaining.any():
            is_odd = (remaining & 1) == 1
            contributions[is_odd] = _multiply_polynomials(contributions[is_odd], factor)
            factor = _multiply_polynomials(factor, factor)
            remaining = remaining >> 1
        return pa.array(contributions.astype(np.int64))

    return arrow_udf(shift_crcs, "long")(crc, bytes_after)


def _multiply_polynomials(polynomials: np.ndarray, factor: np.uint32) -> np.ndarray:
    product = np.zeros_like(polynomials)
    for coefficient in f"{factor:032b}":
        if coefficient == "1":
            product = product ^ polynomials
        polynomials = (polynomials >> 1) ^ ((polynomials & 1) * POLYNOMIAL)
    return product
