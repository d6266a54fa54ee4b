"""Detect license texts and notices in documents using MinHash LSH over sliding windows.

Documents are split into overlapping windows of shingles. Templates are split into *fragments* short
enough to fit entirely within one window, wherever they occur in a document. If a document contains
the template, the probability that a fragment collides with a window in a given band therefore has
a known lower bound. Each (fragment, band) pair is a *trial*.

The number of bands depends on template length. A notice of a few words needs many bands, so that at
least one trial collides. A full text needs one band for a subset of its fragments, and a minimum
number of collisions (``quorum``), so that common phrases it shares with ordinary prose do not make
it a candidate. Candidates are verified by exact containment.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.containment import (
    ROW_KEY_COLUMNS,
    held_shingles,
    with_row_keys,
    prepare_targets,
    hash_shingle_at,
    get_shingle_widths,
    with_matches,
    words,
)
from tallyloom.llm.staging import probe_index
from tallyloom.session import materialize

SHINGLE_WORDS = 3
THRESHOLD = 0.8


@dataclass(frozen=True)
class BandingConfig:
    """Window and fragment sizes in shingles, hashes per band, and the target false negative rate.

    The defaults suit template sets that include notices of a few words. If all templates are long,
    larger windows and fragments make a scan cheaper.
    """

    window: int = 4
    fragment: int = 2
    rows: int = 1
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            1 < self.fragment < self.window
            and self.rows > 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "need 1 < fragment < window, rows > 0 and 0 < miss_probability < 1"
            )

    @property
    def stride(self) -> int:
        return self.window - self.fragment + 1

    def bands(self, band_miss_prob: float) -> int:
        """Return the number of bands a template needs, given its per-band miss probability."""
        return ceil(
            log(self.miss_probability, max(band_miss_prob, self.miss_probability))
        )

    def keys(self, df: DataFrame, shingles: list[Column], band: Column) -> DataFrame:
        """Add the shingles' MinHash for ``band`` as ``key``. ``band`` may generate several rows."""
        names = [f"member_{i}" for i in range(len(shingles))]

        def compute_minhash(row: int) -> Column:
            seed = xxhash64(col("band").cast("int") * self.rows + row)
            return least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in names))

        key = reduce(
            lambda a, b: a.bitwiseXOR(b), map(compute_minhash, range(self.rows))
        )
        with_shingles = df.withColumns(dict(zip(names, shingles)))
        return with_shingles.select("*", band.alias("band")).withColumn("key", key)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Match each row of ``documents`` (doc_id, text) against ``templates`` (license, text).

    A document matches if it contains at least a ``threshold`` fraction of the template's distinct
    shingles of ``width`` words, ignoring case, spacing and punctuation. The false negative rate is
    at most about ``banding.miss_probability``. A template's score is its matched shingle count minus
    its missing shingle count, so a full text outranks both a mention and a related license.

    ``matches`` lists (license, containment) by descending score, with ties broken by name, and
    ``license`` is the top match or null. A template is dropped if higher-scoring ones cover all its
    matched shingles, as when one license text mentions another. Only the highest-scoring template
    of each license is reported.

    Documents and templates whose text is null or has no words match nothing. Every document row is
    evaluated independently on its full text and returned, even if its id is null or duplicated.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    rows = with_row_keys(documents)
    targets = prepare_targets(templates, "license", width)
    fragmented = _fragment_templates(targets, threshold, banding)
    band_miss_prob = F.pow(1 - col("chance"), size("fragments"))
    num_bands = banding.bands(fragmented.agg(F.max(band_miss_prob)).first()[0] or 0)
    index = materialize(_build_template_band_keys(fragmented, banding, num_bands))

    probes = (
        _build_window_band_keys(rows, shingle_width, banding, num_bands)
        for shingle_width in get_shingle_widths(targets)
    )
    candidates = (
        probe_index(reduce(DataFrame.union, probes), index, "key", ROW_KEY_COLUMNS[0])
        .groupBy(*ROW_KEY_COLUMNS, "target", "quorum")
        .count()
        .where(col("count") >= col("quorum"))
        .select(*ROW_KEY_COLUMNS, "target")
    )
    matched = with_matches(
        documents, _rank_matches(held_shingles(rows, candidates, targets), threshold)
    )
    return matched.select(
        "doc_id", get("matches", 0)["license"].alias("license"), "matches"
    )


def _fragment_templates(
    targets: DataFrame, threshold: float, banding: BandingConfig
) -> DataFrame:
    """Split templates into ``fragments``, sorted by hash, with a minimum collision probability.

    ``chance`` is per trial: any matched shingle may have the minimum hash in the union of its
    fragment and its window.
    """
    num_shingles = size("shingles")
    starts = sequence(lit(1), num_shingles, lit(banding.fragment))
    fragments = transform(
        starts, lambda start: F.slice("shingles", start, banding.fragment)
    )
    # The epsilon only guards against floating-point error; underestimating loses no matches.
    min_overlap = greatest(F.ceil(num_shingles * threshold - 1e-6), lit(1))
    max_union_size = banding.window + least(num_shingles, lit(banding.fragment)) - 1
    return (
        targets.withColumn("shingles", array_distinct("shingles"))
        .withColumn("fragments", sort_array(fragments))
        .withColumn(
            "chance",
            F.pow(min_overlap / size("fragments") / max_union_size, banding.rows),
        )
        .select("target", "fragments", "chance")
    )


def _build_template_band_keys(
    fragmented: DataFrame, banding: BandingConfig, num_bands: int
) -> DataFrame:
    """Return (key, target, quorum) for each template's trials, using at most ``num_bands`` bands.

    By the Chernoff bound, the collision count falls sqrt(-2 * m * ln(p)) below its mean m with
    probability at most p, the miss probability. Trials are added until the resulting quorum is m/2.
    """
    num_fragments = size("fragments")
    neg_log_miss_prob = -log(banding.miss_probability)
    num_trials = least(
        num_fragments.cast("long") * num_bands,
        F.ceil(8 * neg_log_miss_prob / col("chance")),
    )
    expected_collisions = num_trials * col("chance")
    min_collisions = (
        expected_collisions - sqrt(2 * neg_log_miss_prob * expected_collisions)
    ).alias("quorum")
    trial = explode(sequence(lit(0), num_trials - 1)).alias("trial")
    trials = fragmented.select("*", min_collisions, trial)

    # Pad a short fragment with its first shingle, which does not change the MinHash.
    fragment = get("fragments", (col("trial") % num_fragments).cast("int"))
    shingles = [
        coalesce(get(fragment, n), get(fragment, 0)) for n in range(banding.fragment)
    ]
    keyed = banding.keys(trials, shingles, floor(col("trial") / num_fragments))
    return keyed.select("key", "target", "quorum")


def _build_window_band_keys(
    rows: DataFrame, width: int, banding: BandingConfig, num_bands: int
) -> DataFrame:
    last_start = greatest(size("words") - width, lit(0))
    starts = explode(sequence(lit(0), last_start, lit(banding.stride))).alias("start")
    windows = rows.select(*ROW_KEY_COLUMNS, words("text").alias("words")).select(
        "*", starts
    )
    shingles = [
        hash_shingle_at("words", col("start") + n, width) for n in range(banding.window)
    ]
    band_ids = explode(sequence(lit(0), lit(num_bands - 1)))
    return banding.keys(windows, shingles, band_ids).select(*ROW_KEY_COLUMNS, "key")


def _rank_matches(candidates: DataFrame, threshold: float) -> DataFrame:
    """Rank ``held_shingles`` output into ``matches`` per row key, with at most one per template."""
    overlap = size("held")
    num_shingles = size("shingles")
    match = struct(
        col("name").alias("license"), (overlap / num_shingles).alias("containment")
    )
    entry = struct(
        (num_shingles - 2 * overlap).alias("doubt"), match.alias("match"), "held"
    )
    qualifying_entry = when(overlap / num_shingles >= threshold, entry)

    def has_uncovered_shingles(current: Column) -> Column:
        higher_scoring = F.filter(
            "entries", lambda other: other["doubt"] < current["doubt"]
        )
        return size(array_except(current["held"], flatten(higher_scoring["held"]))) > 0

    def is_first_for_license(current: Column, index: Column) -> Column:
        preceding = F.slice("matches", 1, index)
        return ~exists(
            preceding, lambda other: other["license"].eqNullSafe(current["license"])
        )

    return (
        candidates.groupBy(*ROW_KEY_COLUMNS)
        .agg(sort_array(collect_list(qualifying_entry)).alias("entries"))
        .select(
            *ROW_KEY_COLUMNS,
            F.filter("entries", has_uncovered_shingles)["match"].alias("matches"),
        )
        .withColumn("matches", F.filter("matches", is_first_for_license))
    )
