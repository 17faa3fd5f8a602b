"""Split a corpus vocabulary into frequent words, which are broadcast, and rare words.

Word frequencies are highly uneven, so a join on the word would be badly skewed. The frequent words
cover nearly all occurrences within a bounded size, and the remaining words contain no hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2

BANDS_PER_DOUBLING = 8


def build_frequency_filter(
    vocabulary: DataFrame, entry_bytes: Column, budget_bytes: int
) -> tuple[Column, bool]:
    """Build a filter for the entries with the most `occurrences` that fit within `budget_bytes`.

    Returns the predicate and whether the whole vocabulary fits. Only one total per frequency band
    is collected to the driver.
    """
    band = floor(log2("occurrences") * BANDS_PER_DOUBLING)
    band_sizes = vocabulary.groupBy(band).agg(F.sum(entry_bytes)).collect()
    for band_index, band_bytes in sorted(band_sizes, reverse=True):
        budget_bytes -= band_bytes
        if budget_bytes < 0:
            return band > band_index, False
    return lit(True), True
