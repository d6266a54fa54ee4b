from collections import Counter
from functools import cache
from itertools import islice

from tests.brute_force.common import default, group_by, job, deduplicate
from tests.brute_force.text import lines_by_chunk


def contains_needle(text, needle):
    return text is not None and needle in text.lower()


def make_search_fn(t):
    documents = sorted(t.help_docs, key=lambda d: d.doc_id)

    @cache
    def find_matches(needle):
        return [
            d
            for d in documents
            if contains_needle(d.title, needle) or contains_needle(d.body, needle)
        ]

    def search(query, max_results):
        return (
            []
            if query is None
            else find_matches(query.lower())[: default(max_results, 3)]
        )

    return search


def answers(t):
    search = make_search_fn(t)
    return [
        (s, search(s.query_text, s.max_results)) for s in deduplicate(t.search_requests)
    ]


def needle_counts(t):
    queries = (s.query_text for s in deduplicate(t.search_requests))
    return Counter(query.lower() for query in queries if query is not None)


@job
def doc_search(t):
    return (
        (s.search_id, rank, *d)
        for s, hits in answers(t)
        for rank, d in enumerate(hits, 1)
    )


@job
def stream_doc_search(t):
    for s, hits in answers(t):
        yield s.search_id, [d.doc_id for d in hits], [d.title for d in hits]


@job
def doc_hit_counts(t):
    all_hits = (
        (d.doc_id, i, s.query_text.lower())
        for s, docs in answers(t)
        for i, d in enumerate(docs)
    )
    hits_by_doc = group_by(all_hits, lambda hit: hit[0])
    for d in t.help_docs:
        hits = hits_by_doc[d.doc_id]
        yield d.doc_id, len(hits), sum(hit[1] == 0 for hit in hits), len(
            {hit[2] for hit in hits}
        )


@job
def search_query_coverage(t):
    search = make_search_fn(t)
    for needle, search_count in needle_counts(t).items():
        hits = search(needle, len(t.help_docs))
        title_hit_count = sum(contains_needle(d.title, needle) for d in hits)
        yield needle, search_count, len(hits), title_hit_count, (
            hits[0].doc_id if hits else None
        )


@job
def stored_line_search(t):
    lines = [(r.line.lower(), r) for rows in lines_by_chunk(t).values() for r in rows]
    for needle in needle_counts(t):
        hits = islice((r for lower_line, r in lines if needle in lower_line), 3)
        yield from (
            (needle, rank, r.chunk_id, r.line_no, r.line)
            for rank, r in enumerate(hits, 1)
        )
