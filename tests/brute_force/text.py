import zlib
from collections import Counter

from tests.brute_force.common import default, group_by, job, deduplicate


def lines_by_chunk(t):
    rows = group_by(
        (r for r in deduplicate(t.chunk_lines, 2) if r.line is not None),
        lambda r: r.chunk_id,
    )
    return {chunk: rows[chunk.chunk_id] for chunk in sorted(t.chunks)}


def inputs(t):
    return {
        chunk: tuple(r.line for r in rows) for chunk, rows in lines_by_chunk(t).items()
    }


def batches(t):
    by_batch = group_by(inputs(t).items(), lambda item: item[0].batch_id)
    return {batch_id: dict(by_batch[batch_id]) for batch_id in sorted(by_batch)}


def merge_chunks(chunks):
    return "\n".join(line.upper() for lines in chunks for line in lines)


def words(lines):
    return sum(len(line.split()) for line in lines)


def size(text):
    return len(text.split("\n")), words([text])


def get_first_line(text):
    return next(iter(text.splitlines()), None)


def note(num_chunks, text):
    return "{} chunks, {} lines, {} words".format(num_chunks, *size(text))


def canonical_chunk_ids(t):
    seen = {}
    return {
        chunk: (
            seen.setdefault((chunk.code_version, lines), chunk.chunk_id)
            if lines
            else None
        )
        for chunk, lines in inputs(t).items()
    }


def requested_sizes(run):
    num_chunks = default(run.num_chunks, 4)
    return [(c, 10) for c in range(num_chunks)] + [
        (num_chunks, default(run.heavy_lines, 1000))
    ]


def made_up(chunk_no, lines):
    return [f"CHUNK {chunk_no}, LINE {i}: HELLO FROM WORKER ✨" for i in range(lines)]


@job
def name_message_job(t):
    for r in t.name_requests:
        if r.first_name is None or r.last_name is None:
            yield r.run_id, None, None, None
        else:
            name = r.first_name + " " + r.last_name
            yield r.run_id, name, len(name), f"'{name}' has {len(name)} characters"


@job
def generated_chunk_lines(t):
    for run in t.text_runs:
        for c, num_lines in requested_sizes(run):
            yield from (
                (run.run_id, c, i, line) for i, line in enumerate(made_up(c, num_lines))
            )


@job
def generated_text_job(t):
    for run in t.text_runs:
        chunks = [made_up(*chunk) for chunk in requested_sizes(run)[:-1]]
        text = merge_chunks(chunks)
        yield run.run_id, len(chunks), *size(text), [
            words(c) for c in chunks
        ], get_first_line(text)


@job
def generated_text_hardened_job(t):
    seen = set()
    for run in sorted(t.text_runs, key=lambda r: r.run_id):
        keys = {(run.code_version, *chunk) for chunk in requested_sizes(run)}
        chunks = [made_up(*chunk) for chunk in requested_sizes(run)]
        text = merge_chunks(chunks)
        counts = len(chunks), chunks.count([]), len(keys & seen)
        yield run.run_id, *counts, *size(text), note(len(chunks), text), get_first_line(
            text
        )
        seen |= keys


@job
def text_archive_job(t):
    for batch_id, chunks in batches(t).items():
        text = merge_chunks(chunks.values())
        yield batch_id, len(chunks), list(chunks.values()).count(()), *size(
            text
        ), get_first_line(text)


@job
def text_archive_hardened_job(t):
    canonical_ids = canonical_chunk_ids(t)
    for batch_id, chunks in batches(t).items():
        num_reused = sum(
            canonical_ids[chunk] not in (None, chunk.chunk_id) for chunk in chunks
        )
        num_failed = list(chunks.values()).count(())
        yield batch_id, note(
            len(chunks), merge_chunks(chunks.values())
        ), num_failed, num_reused


@job
def archive_roundtrip(t):
    for batch_id, chunks in batches(t).items():
        data = merge_chunks(chunks.values()).encode()
        yield batch_id, len(data), data.count(b"\n"), zlib.crc32(data)


@job
def chunk_word_counts(t):
    for chunk, lines in inputs(t).items():
        outcome = (words(lines), None) if lines else (None, "empty chunk")
        yield chunk.chunk_id, len(lines), *outcome


@job
def batch_word_tally(t):
    for batch_id, chunks in batches(t).items():
        counts = [words(lines) for lines in chunks.values() if lines]
        failed_ids = [chunk.chunk_id for chunk, lines in chunks.items() if not lines]
        yield batch_id, counts, failed_ids, len(counts), len(failed_ids)


@job
def strict_word_tally(t):
    rows = group_by(deduplicate(t.chunk_lines, 2), lambda r: r.chunk_id)
    for batch_id, chunks in batches(t).items():
        for chunk in chunks:
            lines = [r.line for r in rows[chunk.chunk_id]]
            if not lines or None in lines:
                error = "null input" if lines else "empty chunk"
                yield batch_id, "failed", chunk.chunk_id, error, None
                break
        else:
            yield batch_id, "ok", None, None, sum(map(words, chunks.values()))


@job
def merged_chunk_text(t):
    for chunk, lines in inputs(t).items():
        for segment_no, start in enumerate(range(0, len(lines), 50)):
            segment = lines[start : start + 50]
            yield chunk.chunk_id, segment_no, len(segment), merge_chunks([segment])


@job
def archive_line_index(t):
    offsets, newline_counts = Counter(), Counter()
    for chunk, rows in lines_by_chunk(t).items():
        batch = chunk.batch_id
        for r in rows:
            data = r.line.upper().encode()
            yield r.chunk_id, r.line_no, batch, newline_counts[batch] + 1, offsets[
                batch
            ], len(data)
            offsets[batch] += len(data) + 1
            newline_counts[batch] += data.count(b"\n") + 1


def chunk_metrics(t):
    return [
        (
            chunk.chunk_id,
            chunk.batch_id,
            len(lines),
            words(lines),
            len("".join(lines).encode()),
        )
        for chunk, lines in inputs(t).items()
    ]


@job
def heavy_chunk_report(t):
    metrics = chunk_metrics(t)
    total_lines = sum(m[2] for m in metrics)
    heavy_chunks = [m for m in metrics if m[2] * len(metrics) > 5 * total_lines]
    for rank, m in enumerate(sorted(heavy_chunks, key=lambda m: (-m[2], m[0])), 1):
        yield *m, m[2] / total_lines, rank


@job
def chunk_delivery_audit(t):
    batch_by_chunk = {chunk.chunk_id: chunk.batch_id for chunk in t.chunks}
    delivered = group_by(t.chunk_lines, lambda r: r.chunk_id)
    for chunk_id in batch_by_chunk.keys() | delivered.keys():
        lines = {r.line_no: r.line for r in delivered[chunk_id]}
        nulls = list(lines.values()).count(None)
        expected_line_nos = range(max(lines, default=-1) + 1)
        missing = len(expected_line_nos) - sum(
            line_no in expected_line_nos for line_no in lines
        )
        violations = {
            "unlisted": chunk_id not in batch_by_chunk,
            "empty": not lines,
            "gaps": missing,
            "null_lines": nulls,
        }
        status = next((name for name, violated in violations.items() if violated), "ok")
        duplicates = len(delivered[chunk_id]) - len(lines)
        yield chunk_id, batch_by_chunk.get(chunk_id), len(
            lines
        ), nulls, duplicates, missing, status


@job
def tolerant_row_step(t):
    for r in deduplicate(t.chunk_lines, 2):
        if r.line is None:
            yield r.chunk_id, r.line_no, None, "null input", 0
        elif words([r.line]):
            yield r.chunk_id, r.line_no, words([r.line]), None, 1
        else:
            yield r.chunk_id, r.line_no, None, "no words", 3


@job
def chunk_result_cache(t):
    """Yield the expected rows without the fingerprint column, whose values are unspecified."""
    lines = inputs(t)
    for chunk, canonical_id in canonical_chunk_ids(t).items():
        if canonical_id is None:
            yield chunk.chunk_id, "failed", None, None
        else:
            outcome = "computed" if canonical_id == chunk.chunk_id else "reused"
            yield chunk.chunk_id, outcome, canonical_id, words(lines[chunk])


@job
def batch_summary_cache(t):
    seen = {}
    for batch_id, chunks in batches(t).items():
        canonical_id = seen.setdefault(
            tuple((c.code_version, chunks[c]) for c in chunks), batch_id
        )
        yield batch_id, canonical_id, canonical_id != batch_id, len(chunks), *size(
            merge_chunks(chunks.values())
        )


@job
def daily_cache_refresh(t):
    lines = inputs(t)
    cached_keys = set()
    seen_inputs = set()
    sorted_chunks = sorted(t.chunks, key=lambda c: (c.submitted_at, c.chunk_id))
    for day, chunks in group_by(sorted_chunks, lambda c: c.submitted_at.date()).items():
        counts = Counter()
        for chunk in chunks:
            cache_key = lines[chunk], chunk.code_version
            if not lines[chunk]:
                counts["failed"] += 1
                continue
            miss_reason = "code" if lines[chunk] in seen_inputs else "input"
            counts["hit" if cache_key in cached_keys else miss_reason] += 1
            cached_keys.add(cache_key)
            seen_inputs.add(lines[chunk])
        yield day, counts["hit"], counts["code"], counts["input"], counts[
            "failed"
        ], len(cached_keys)


@job
def stream_text_archive(t):
    for batch_id, chunks in batches(t).items():
        if non_empty_chunks := [lines for lines in chunks.values() if lines]:
            yield batch_id, len(non_empty_chunks), *size(merge_chunks(non_empty_chunks))


def document_texts(t):
    return [
        d.text
        for d in sorted(t.documents, key=lambda d: d.doc_id)
        if d.text is not None
    ]


@job
def document_lines(t):
    for d in t.documents:
        lines = [] if d.text is None else d.text.split("\n")
        yield from (
            (d.doc_id, i, line.upper(), words([line])) for i, line in enumerate(lines)
        )


@job
def corpus_summary(t):
    text = merge_chunks([document_texts(t)])
    num_chunks = len(t.documents)
    yield num_chunks, *size(text), note(num_chunks, text), get_first_line(text)


@job
def corpus_text_export(t):
    data = "".join(text.upper() + "\n" for text in document_texts(t)).encode()
    yield data.count(b"\n"), len(data), zlib.crc32(data)


@job
def cached_function_job(t):
    chunks_by_id = {c.chunk_id: c for c in t.chunks}
    rows = [
        (r, chunks_by_id[r.chunk_id])
        for r in deduplicate(t.chunk_lines, 2)
        if r.chunk_id in chunks_by_id
    ]
    cached_keys = {
        (r.line, c.code_version) for r, c in rows if str(c.submitted_at) < "2025-03-17"
    }
    for r, c in rows:
        if r.line is None:
            yield r.chunk_id, r.line_no, "skipped", None, "null input", 0
        elif not r.line:
            yield r.chunk_id, r.line_no, "failed", None, "empty line", 3
        else:
            outcome, attempts = (
                ("hit", 0) if (r.line, c.code_version) in cached_keys else ("miss", 1)
            )
            yield r.chunk_id, r.line_no, outcome, r.line.upper(), None, attempts


@job
def edited_code_rerun_job(t):
    lines = [r.line for r in deduplicate(t.chunk_lines, 2)]
    seen = set()
    code_versions = [("", " "), (" ", " "), (" ", "\t"), ("", " ")]
    for execution, (strip_chars, separator) in enumerate(code_versions, 1):
        prepared = [
            line.upper().strip(strip_chars) for line in lines if line is not None
        ]
        for step_name, code_version, step_inputs, sizes in (
            ("prepare", strip_chars, lines, map(len, prepared)),
            (
                "measure",
                separator,
                prepared,
                (len(x.split(separator)) for x in prepared),
            ),
        ):
            keys = {
                (step_name, code_version, value)
                for value in step_inputs
                if value is not None
            }
            counts = (
                len(step_inputs),
                step_inputs.count(None),
                len(keys & seen),
                len(keys - seen),
                sum(sizes),
            )
            yield execution, step_name, *counts
            seen |= keys
