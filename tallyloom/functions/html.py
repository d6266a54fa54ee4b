"""HTML report rendering."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, replace, transform

from tallyloom.functions.text import render_template

# Report templates.
ARCHIVE_REPORT_TEMPLATE = (
    "<h2>Production Pipeline Report</h2><p>{note}</p><p>Archive: {path}</p>"
)
RESEARCH_REPORT_TEMPLATE = (
    "<h2>{question}</h2>{sections}<hr><h3>Recommendation</h3><p>{answer}</p>"
)
RESEARCH_SECTION_TEMPLATE = "<h3>{topic}</h3><p>{finding}</p>"

HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape_html(text: Column) -> Column:
    """Escape text so that it is safe to place between HTML tags."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_research_report(
    question: Column, findings: Column, answer: Column, escape: bool
) -> Column:
    """Render a question, a section per (topic, finding) pair and the recommendation.

    Questions and model replies may contain markup. Set ``escape`` if the report will be displayed
    in a browser outside a sandbox.
    """

    def maybe_escape(text: Column) -> Column:
        return escape_html(text) if escape else text

    def render_section(pair: Column) -> Column:
        return render_template(
            RESEARCH_SECTION_TEMPLATE,
            topic=maybe_escape(pair["topic"]),
            finding=maybe_escape(pair["finding"]),
        )

    sections = array_join(transform(findings, render_section), "")
    return render_template(
        RESEARCH_REPORT_TEMPLATE,
        question=maybe_escape(question),
        sections=sections,
        answer=maybe_escape(answer),
    )
