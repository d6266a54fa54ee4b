"""Detect and mask PII using validated regex matches and a trained sequence tagger."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tallyloom.functions.arrays import coalesce_to_empty_array
from tallyloom.llm.buffers import slice_by_size
from tallyloom.llm.pii_patterns import find_pattern_spans
from tallyloom.llm.pii_tagger import Span, CrfTagger, train_crf

PATTERN, TAGGER = "pattern", "tagger"
SPANS_TYPE = "array<struct<kind:string, start:int, end:int, source:string>>"

MAX_EXAMPLES = 5000
BATCH_CHARACTERS = 1 << 17


def fit_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> CrfTagger:
    """Train a tagger on labelled sentences with columns ``text`` and ``spans`` (kind, start, end).

    Training uses at most ``max_examples`` distinct rows, sampled by hash. Null texts and spans with
    a null field are ignored. If the input has no spans, the tagger detects nothing.
    """
    deduped = (
        examples.select("text", coalesce_to_empty_array("spans").alias("spans"))
        .dropna()
        .distinct()
    )
    sample = deduped.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        [
            Span(span.kind, span.start, span.end)
            for span in row.spans
            if span and None not in span
        ]
        for row in sample
    ]
    return train_crf([row.text for row in sample], spans)


def find_personal_data(documents: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Add the PII ``spans`` detected in each row's ``text``, and the ``masked`` text.

    Spans are (kind, start, end, source), sorted by start, with code point offsets and an exclusive
    end. All ``pii_patterns`` matches are included with source 'pattern'; 'tagger' spans are added
    unless already covered. In ``masked``, each group of overlapping spans is replaced by a
    placeholder for the first span's kind, such as ``[EMAIL]``.

    A null text has no spans and stays null. Every row is preserved and processed independently.
    Texts are never split or truncated, so detection does not depend on a value's position or on
    the length of the text.
    """
    detected = detect_and_mask_pii("text", tagger)
    masked = coalesce(detected["masked"], "text")
    return documents.withColumns({"spans": detected["spans"], "masked": masked})


def detect_and_mask_pii(text: Column | str, tagger: CrfTagger) -> Column:
    """Return a (spans, masked) struct, where ``masked`` is null if there is nothing to mask."""
    result_type = DataType.fromDDL(f"struct<spans:{SPANS_TYPE}, masked:string>")
    arrow_type = to_arrow_type(result_type)
    # The broadcast size depends only on the number of PII kinds: about 1 MB per kind.
    broadcast_state = SparkSession.active().sparkContext.broadcast(vars(tagger))

    def scan_batch(texts: pa.Array) -> pa.Array:
        local_tagger = CrfTagger(**broadcast_state.value)
        results = []
        texts = texts.fill_null("")
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), BATCH_CHARACTERS
        ):
            batch = texts[batch_slice].to_pylist()
            results += map(_merge_and_mask_spans, batch, local_tagger.tag(batch))
        return pa.array(results, arrow_type)

    return arrow_udf(scan_batch, result_type)(text)


def _merge_and_mask_spans(
    text: str, tagged: list[Span]
) -> tuple[list[tuple], str | None]:
    """Return the merged pattern and tagger spans, and the masked text (None if no spans)."""
    spans = [(*span, PATTERN) for span in find_pattern_spans(text)]
    spans += [(*span, TAGGER) for span in tagged]
    merged, parts, masked_end = [], [], 0
    for kind, start, end, source in sorted(spans, key=lambda span: span[1]):
        if source == PATTERN or end > masked_end:
            merged.append((kind, start, end, source))
        if start >= masked_end:
            parts += [text[masked_end:start], f"[{kind.upper()}]"]
        masked_end = max(masked_end, end)
    return merged, "".join([*parts, text[masked_end:]]) if merged else None
