from itertools import count

from tests.brute_force.common import (
    as_double,
    is_list_of,
    is_number,
    is_string,
    job,
    deduplicate,
    parse_strict_json,
)
from tests.brute_force.text import words
from tests.brute_force.values import score

INPUT_VALIDATORS = {
    "research": {"question": is_string, "n": lambda n: type(n) is int},
    "enrich": {"values": lambda v: is_list_of(v, is_number)},
    "tally": {
        "chunks": lambda v: is_list_of(v, lambda lines: is_list_of(lines, is_string))
    },
    "chat": {
        "message": is_string,
        "memory": lambda v: is_list_of(v, lambda m: type(m) is dict),
    },
}


def verdict(submission):
    validators = INPUT_VALIDATORS.get(submission.entry)
    args = parse_strict_json(submission.inputs)
    if validators is None:
        return "unknown_entry"
    if type(args) is not dict:
        return "malformed"
    if set(args) - set(validators):
        return "unknown_argument"
    if submission.entry in ("tally", "chat") and set(validators) - set(args):
        return "missing_argument"
    return (
        "ok"
        if all(validators[name](value) for name, value in args.items())
        else "wrong_type"
    )


def parse_valid_submissions(t, entry):
    valid = (
        s for s in deduplicate(t.run_inputs) if s.entry == entry and verdict(s) == "ok"
    )
    return {s.submission_id: parse_strict_json(s.inputs) for s in valid}


@job
def run_input_validation(t):
    return ((s.submission_id, s.entry, verdict(s)) for s in deduplicate(t.run_inputs))


@job
def entry_point_runs(t):
    for s in deduplicate(t.run_inputs):
        args = parse_strict_json(s.inputs)
        if s.entry in ("enrich", "tally") and verdict(s) != "ok":
            yield s.submission_id, s.entry, False, None, None
        elif s.entry == "enrich":
            scores = [score(as_double(x)) for x in args.get("values", [1, 2, 3, 10])]
            yield s.submission_id, s.entry, True, scores, None
        elif s.entry == "tally":
            yield s.submission_id, s.entry, True, None, [
                words(c) for c in args["chunks"] if c
            ]


@job
def nested_chunk_flatten(t):
    for submission_id, args in parse_valid_submissions(t, "tally").items():
        merged_no = count()
        for chunk_no, lines in enumerate(args["chunks"]):
            for line_no, line in enumerate(lines):
                yield submission_id, chunk_no, line_no, next(merged_no), line


@job
def chat_request_ingest(t):
    for submission_id, args in parse_valid_submissions(t, "chat").items():
        for message_no, message in enumerate(args["memory"]):
            fields = {
                name: value for name, value in message.items() if is_string(value)
            }
            yield submission_id, message_no, fields.get("role"), fields.get(
                "content"
            ), False
        yield submission_id, len(args["memory"]), "user", args["message"], True


TOOL_INPUT_SCHEMAS = {
    "chat": {"message": "", "memory": [{"role": "", "content": ""}]},
    "tally": {"chunks": [[""]]},
}


def find_schema_violations(value, schema, pointer=""):
    if type(value) is not type(schema):
        yield pointer
    elif type(schema) is list:
        for index, element in enumerate(value):
            yield from find_schema_violations(element, schema[0], f"{pointer}/{index}")
    elif type(schema) is dict:
        for name in value.keys() | schema.keys():
            child_pointer = f"{pointer}/" + name.replace("~", "~0").replace("/", "~1")
            in_both = name in value and name in schema
            yield from (
                find_schema_violations(value[name], schema[name], child_pointer)
                if in_both
                else [child_pointer]
            )


def storable(text):
    return "".join("\ufffd" if "\ud800" <= char <= "\udfff" else char for char in text)


@job
def object_argument_tool_job(t):
    for s in (s for s in deduplicate(t.run_inputs) if s.entry in TOOL_INPUT_SCHEMAS):
        args = parse_strict_json(s.inputs)
        if violations := sorted(
            find_schema_violations(args, TOOL_INPUT_SCHEMAS[s.entry])
        ):
            yield s.submission_id, s.entry, violations, "bad arguments", None, None
        elif s.entry == "chat":
            messages = [(m["role"], m["content"]) for m in args["memory"]]
            history = [
                list(map(storable, x)) for x in [*messages, ("user", args["message"])]
            ]
            yield s.submission_id, s.entry, [], None, history, None
        else:
            text = "\n".join(sum(args["chunks"], []))
            summary = len(args["chunks"]), len(text.split("\n")), len(text.split())
            yield s.submission_id, s.entry, [], None, None, summary
