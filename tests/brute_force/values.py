import math

import numpy as np

from tests.brute_force.common import group_by, job, deduplicate


def score(x):
    with np.errstate(all="ignore"):
        return None if x is None else 100 * np.log1p(x).item()


def scores_by_run(t):
    runs = group_by(deduplicate(t.value_items, 2), lambda r: r.run_id)
    return {run_id: [score(r.x) for r in rows] for run_id, rows in runs.items()}


@job
def enrich_values_job(t):
    domains = {"None": "missing", "-inf": "pole", "nan": "undefined", "inf": "infinite"}
    for r in deduplicate(t.value_items, 2):
        yield r.run_id, r.pos, domains.get(str(score(r.x)), "finite"), score(r.x)


@job
def enrich_ordered_gather(t):
    return (
        (run_id, len(scores), scores) for run_id, scores in scores_by_run(t).items()
    )


@job
def stream_enrich_scores(t):
    for run_id, scores in scores_by_run(t).items():
        finite = [s for s in scores if s is not None and math.isfinite(s)]
        yield run_id, len(scores), len(finite), min(finite, default=None), max(
            finite, default=None
        )
