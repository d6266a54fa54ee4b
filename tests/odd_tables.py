"""Small input tables covering edge cases.

All data is synthetic, including the names, chat turns, model replies and the deliberately
malformed JSON.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count, product

from tests.brute_force.research import (
    brief_prompt,
    finding_prompt,
    plan_prompt,
    sha256,
    synthesis_prompt,
)

START = datetime(2025, 3, 3)
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

TEXTS = [
    None,
    "",
    " ",
    "plain words here",
    "  padded\tand tabbed  ",
    "straße ﬁne ŉ",
    "İzin ΟΔΥΣΣΕΥΣ cafe\u0301 🙂",
    "two\nlines\n",
    "\nleading feed",
    "carriage\rreturn\r",
    "a\x0bb\x0cc\x1cd\x1de\x1ef\x1fg\x85h\u2028i\u2029j",
    "no\u00a0break zero\u200bwidth \u180e wide\u3000gap",
    "\ufeffmarked",
    "100% _under_ *star* back\\slash [x] {y} <b>&amp; 'q' \"dq\" nul\x00byte",
]

JSON_INPUTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    " \t\r\n{} \n",
    "{} x",
    "{}{}",
    "{'values': [1]}",
    '{"values": [1, 2',
    '{"values": [1,]}',
    '{"values": [01]}',
    '{"values": [NaN]}',
    '{"values": [-Infinity]}',
    '{"values": []}',
    '{"values": [0, -1, -1.5, 1e-18, 1E3, 1e999, 123456789012345678901234567890]}',
    '{"values": [1, null]}',
    '{"values": ["1"]}',
    '{"values": [true]}',
    '{"values": null}',
    '{"values": "x", "values": [2]}',
    '{"values": [2], "values": "x"}',
    '{"Values": [1]}',
    '{"\\u0076alues": [3]}',
    '{"question": "why?", "n": 2}',
    '{"n": 2.0}',
    '{"n": 2e0}',
    '{"n": true}',
    '{"n": "2"}',
    '{"n": -99999999999999999999999}',
    '{"question": 5}',
    '{"question": "raw\ttab"}',
    '{"question": "bad \\x escape"}',
    '{"chunks": []}',
    '{"chunks": [[], ["a b", "", "a b"], [], ["\\u00df\\n\\ud83d\\ude42"], [""]]}',
    '{"chunks": [["a"], null]}',
    '{"chunks": [["a", null]]}',
    '{"chunks": [["a", 1]]}',
    '{"chunks": ["a"]}',
    '{"chunks": [["a"]], "more": 1}',
    '{"message": "hi"}',
    '{"message": "", "memory": []}',
    '{"message": null, "memory": []}',
    '{"message": "hi", "memory": [null]}',
    '{"message": "hi", "memory": [[]]}',
    '{"message": "hi", "memory": [{}, {"role": 1, "content": {"a": 1, "a": 2}, "seen": true}]}',
    '{"message": "hi", "memory": [{"role": "user", "role": "assistant", "content": ""}]}',
]

PLANS = [
    '["a", "b", "c", "d"]',
    'Sure:\n```json\n["a", "", "a"]\n```',
    ' \t["b", "<i>&", "c"]\r\n',
    '\u00a0["a", "b", "c"]',
    '["a", "unknown", "b"]',
    '["a", "b", "c", 7]',
    '["a", null, "b"]',
    '[["a"], "b"]',
    "[]",
    "",
    "no list",
    "] [",
    "['a']",
    '["a",]',
    '["a"] or ["b"]',
    "[NaN]",
]
FINDINGS = {
    "a": "fact a",
    "b": "",
    "c": "fact\nc",
    "d": "fact d",
    "": "nothing",
    "<i>&": "<b>",
}

VALID_ARITHMETIC_CALLS = [
    ("add", '{"a": 12, "b": 8}'),
    ("multiply", '{"b": 3, "a": 20.0}'),
    ("add", '{"a": "x", "a": 1000, "b": 234.5}'),
    ("multiply", '{"a": 1e308, "b": 1e308}'),
    ("multiply", '{"a": 1e999, "b": 0}'),
    ("add", '{"a": -7, "b": 0}'),
]
INVALID_ARITHMETIC_CALLS = [
    ("Add", '{"a": 1, "b": 2}'),
    (None, '{"a": 1, "b": 2}'),
    ("add", None),
    ("add", '{"a": 1}'),
    ("add", '{"a": "1", "b": 2}'),
    ("add", '{"a": true, "b": 2}'),
    ("multiply", '{"a": 1, "b": 2, "c": 3}'),
    ("multiply", '{"a": 1, "b": 2} x'),
]
VALID_SEARCH_CALLS = [
    ("search_docs", '{"query": "PLAIN"}'),
    ("search_docs", '{"query": "", "max_results": -2}'),
    ("search_docs", '{"query": "a", "max_results": null}'),
    ("search_docs", '{"query": "%", "max_results": 99999999999999999999}'),
    ("search_docs", '{"query": "e", "max_results": -99999999999999999999}'),
    ("search_docs", '{"query": "e", "max_results": 0}'),
    ("search_docs", '{"query": "absent"}'),
]
INVALID_SEARCH_CALLS = [
    ("search_docs", '{"query": null}'),
    ("search_docs", '{"query": "a", "max_results": 1.0}'),
    ("search_docs", '{"query": "a", "limit": 1}'),
    ("search_docs", '{"max_results": 1}'),
    ("search", '{"query": "a"}'),
    (None, None),
]
ANSWERS = [
    "It is 20.",
    "60.00001",
    "1,234.5",
    "3-7",
    "1.2.3 or ٣",
    "9" * 400,
    "Plain Words Here",
]


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def text_block(text):
    return {"type": "text", "text": text}


def tool_use_block(name, arguments, call_id="call"):
    return {"type": "tool_use", "id": call_id, "name": name, "input": arguments}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build all input tables. Log tables are randomly ordered and contain duplicate rows."""
    rng = random.Random(seed)

    def duplicate_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    chunks, lines = _make_chunks(rng)
    requests, calls = _make_research_data(rng)
    limits = [None, None, 6, 1, 2, 0, -1, 14, INT_MAX, INT_MIN]
    calculator_requests = [
        (
            5000 + i,
            "calculator",
            None,
            rng.choice(TEXTS),
            None,
            rng.choice(limits),
            START,
        )
        for i in range(120)
    ]
    chat_messages = [
        (
            7000 + i,
            rng.choice([1, 1, 2, 3, -i]),
            rng.choice(TEXTS),
            day(rng.randrange(6)),
        )
        for i in range(120)
    ]
    replies = _make_turns(
        rng, range(4990, 5110), VALID_ARITHMETIC_CALLS * 8 + INVALID_ARITHMETIC_CALLS
    )
    replies += _make_turns(
        rng, range(7005, 7125), VALID_SEARCH_CALLS * 2 + INVALID_SEARCH_CALLS
    )
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        -2.0,
        -0.999,
        0.0,
        1e-18,
        1.0,
        1.0,
        1e200,
    ]
    queries = [*TEXTS, "A", "%", "_", "\\", ".*", "İ", "Σ", "ΣΕΥΣ", "SS", "E\n"]
    queries += ["WORDS HE", "hereplain"]
    searches = product(queries, [None, 0, 1, 5, -1, -40, INT_MAX, INT_MIN])
    entry_points = ["research", "enrich", "tally", "chat", "Tally", " chat", None]
    roles = ["user", "user", "assistant", "User", None]
    return {
        "name_requests": [
            (i, *names, "{}", START) for i, names in enumerate(product(TEXTS, TEXTS))
        ],
        "text_runs": [
            (i * 7 % 100, *params, START)
            for i, params in enumerate(
                product([None, 4, 0, -2, 1, 12], [None, 10, 0, -5], "aab")
            )
        ]
        + [(100, 600, 1100, "a", START), (101, INT_MIN, INT_MIN, "a", START)],
        "chunks": chunks,
        "chunk_lines": duplicate_and_shuffle(lines),
        "value_items": duplicate_and_shuffle(
            [
                (run, pos**5, rng.choice(numbers), START)
                for run in range(20)
                for pos in range(run)
            ]
        ),
        "run_inputs": duplicate_and_shuffle(
            [
                (i, *fields, START)
                for i, fields in enumerate(product(entry_points, JSON_INPUTS))
            ]
        ),
        "agent_requests": requests + calculator_requests,
        "model_calls": duplicate_and_shuffle(calls),
        "agent_replies": duplicate_and_shuffle(replies),
        "help_docs": [
            (i * 37 % 61 - 9, rng.choice(TEXTS), rng.choice(TEXTS)) for i in range(60)
        ],
        "search_requests": duplicate_and_shuffle(
            [(i, *search, START) for i, search in enumerate(searches)]
        ),
        "chat_messages": duplicate_and_shuffle(chat_messages),
        "documents": [
            (50 - i, text) for i, text in enumerate(TEXTS * 3 + ["\ufeff"] * 9)
        ],
        "conversations": duplicate_and_shuffle(
            [
                (
                    rng.randrange(3),
                    rng.choice([None, -1, 0, 1, 2]),
                    rng.choice(roles),
                    text,
                )
                for text in TEXTS * 8
            ]
        ),
    }


def _make_chunks(rng):
    """Build empty, duplicate and near-duplicate batches with interleaved IDs, plus large chunks."""
    contents = [
        [],
        [None],
        [""],
        ["", ""],
        ["a", "b"],
        ["b", "a"],
        ["a\nb"],
        ["ab"],
        ["A", "b"],
    ]
    contents += [["a", None, "b"], *([text, "x"] for text in TEXTS)]
    batches = [[content] for content in contents] * 2
    batches += [[["a"], ["b"]], [["a"], [], ["b"]], [[], ["a"], ["b"]]] * 2
    batches += [[[], [""]], [[""], [""]]] * 2
    batches += [rng.choices(contents, k=5) for _ in range(8)]
    batches += [[rng.choices(TEXTS[1:], k=size) for size in (700, 130, 130)]]
    chunk_ids = iter(sorted(rng.sample(range(-50, 10**6), 400)))
    chunks = []
    lines = [(-99, 0, "unlisted", START), (-98, 5, None, START)]
    for position in range(5):
        for batch_id, batch in enumerate(batches):
            if position < len(batch):
                chunk_id = next(chunk_ids)
                first_line_no = rng.choice([0, 0, 3, -2])
                stride = [1, 5000][batch_id % 2]
                chunks.append(
                    (
                        chunk_id,
                        90 - batch_id,
                        rng.choice("aaaab"),
                        day(rng.randrange(5)),
                    )
                )
                for i, line in enumerate(batch[position]):
                    lines.append((chunk_id, first_line_no + i * stride, line, START))
    return chunks, lines


def _make_research_data(rng):
    """Build brief and research requests, and a call log where most prompts succeed, some on retry."""
    run_ids, requests, replies = count(), [], {}
    for topic in TEXTS * 2:
        requests.append((next(run_ids), "brief", topic, "ignored", None, None, START))
        if topic is not None and rng.random() < 0.5:
            replies[brief_prompt(topic)] = rng.choice(TEXTS)
    replies.update(
        {finding_prompt(topic): finding for topic, finding in FINDINGS.items()}
    )
    for plan_index, plan in enumerate([*PLANS, None]):
        question = f"{rng.choice(TEXTS[1:])}{plan_index}"
        for n in (None, 3, 3, 0, 1, 4, -1, INT_MAX, INT_MIN):
            requests.append(
                (
                    next(run_ids),
                    "research",
                    None,
                    question,
                    n,
                    None,
                    day(rng.randrange(3)),
                )
            )
            replies[plan_prompt(question, n)] = plan
        for topics in (["a", "b", "c", "d"], ["a", "", "a"], ["b", "<i>&", "c"]):
            for size in rng.sample(range(5), 3):
                pairs = [(topic, FINDINGS[topic]) for topic in topics[:size]]
                replies[synthesis_prompt(question, pairs)] = rng.choice(TEXTS)
    requests.append((next(run_ids), "research", "ignored", None, None, None, START))
    requests.append((next(run_ids), "Research", None, "other entry", None, None, START))

    attempts = []
    for prompt, reply in replies.items():
        extra_replies = (
            [json.dumps(["later"])] if reply is not None and rng.random() < 0.3 else []
        )
        attempts += [
            (prompt, response)
            for response in [None] * rng.choice([0, 0, 1, 3]) + [reply] + extra_replies
        ]
    calls = []
    for call_id, (prompt, reply) in enumerate(attempts):
        usage = [rng.choice([None, *rng.sample(range(1, 900), 6)]) for _ in range(2)]
        latency = rng.choice([None, 300_000, 300_001, *rng.sample(range(50, 5000), 9)])
        error = rng.choice([None, "overloaded"])
        started_at = day(rng.uniform(0, 3))
        calls.append(
            (
                call_id,
                sha256(prompt),
                rng.choice("mn"),
                reply,
                error,
                *usage,
                latency,
                started_at,
            )
        )
    degenerate_cases = {
        "single": [(5, 6, 70)],
        "constant": [(5, 6, 70), (5, 6, 90)],
        "fixed input": [(5, 1, 70), (5, 2, 90), (5, 4, 95)],
        "fixed output": [(1, 5, 70), (2, 5, 90), (4, 5, 95)],
        "lockstep": [(1, 4, 70), (2, 7, 90), (7, 22, 95), (11, 34, 300)],
        "huge": [(INT_MAX, INT_MAX, 10), (1, 2, 20)],
    }
    for model, usages in degenerate_cases.items():
        for usage in usages:
            calls.append((len(calls), sha256(model), model, "ok", None, *usage, START))
    return requests, calls


def _make_turns(rng, run_ids, tool_calls):
    """Build runs of varying length, some with missing, out-of-range or post-completion steps."""
    replies = []
    for run_id in run_ids:
        final_step = rng.choice([1, 2, 2, 2, 3, 3, 4, 6, 7, 8, 9, 14])
        for step in range(
            rng.choice([1, 1, 1, -1]), final_step + rng.choice([1, 1, 1, 3])
        ):
            non_tool_blocks = [
                None,
                {"type": "note", "text": "unseen"},
                text_block(rng.choice(TEXTS)),
            ]
            blocks = rng.sample(non_tool_blocks, rng.randrange(3))
            for i in range(rng.choice([0, 1, 1, 2])):
                blocks.append(
                    tool_use_block(*rng.choice(tool_calls), rng.choice([None, f"c{i}"]))
                )
            stop_reason = "tool_use"
            if step == final_step:
                stop_reason = rng.choice(["end_turn", "end_turn", "TOOL_USE", None])
                blocks.append(text_block(rng.choice(ANSWERS + TEXTS[:2])))
            if rng.random() > 0.04:
                replies.append(
                    (
                        run_id,
                        step,
                        stop_reason,
                        rng.choice([blocks] * 12 + [None]),
                        START,
                    )
                )
    return replies
