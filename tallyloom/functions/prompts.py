"""Prompt templates and helpers for parsing the model's plan replies."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, regexp_extract, sha2, transform

from tallyloom.functions.text import render_template

# Prompt templates. Stored replies are keyed by prompt hash, so any edit invalidates them.
BRIEF_PROMPT = "In two sentences, why do {topic} belong on a workflow engine?"
PLAN_PROMPT = (
    "List exactly {n} short research sub-topics for: {question}. "
    "Reply as a JSON array of strings, nothing else."
)
FINDING_PROMPT = "In 3 sentences, give the key facts a decision-maker needs on: {topic}"
FINDING_NOTE_TEMPLATE = "- {topic}: {finding}"
SYNTHESIS_PROMPT = (
    "Question: {question}\nFindings:\n{notes}\n\n"
    "Write a 4-sentence recommendation grounded in the findings."
)


def prompt_hash(prompt: Column | str) -> Column:
    """Return a prompt's lookup key: the SHA-256 of its UTF-8 bytes, in lowercase hex."""
    return sha2(prompt, 256)


def format_findings(findings: Column | str) -> Column:
    """Format an array of (topic, finding) pairs as one note per line."""
    notes = transform(
        findings,
        lambda pair: render_template(
            FINDING_NOTE_TEMPLATE, topic=pair["topic"], finding=pair["finding"]
        ),
    )
    return array_join(notes, "\n")


def extract_json_array(reply: Column | str) -> Column:
    """Extract the substring from the first ``[`` to the last ``]``, or '' if there is no match."""
    return regexp_extract(reply, r"(?s)^[^\[]*+(\[.*\])", 1)
