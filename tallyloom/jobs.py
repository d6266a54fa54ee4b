"""Registry of all jobs, keyed by name."""

from importlib import resources

from tallyloom.plans import (
    agent_audits,
    archiving,
    caches,
    calculator,
    call_log,
    chat,
    chunks,
    completions,
    documents,
    enrichment,
    live,
    names,
    research,
    research_audits,
    search,
    submissions,
    tool_agents,
)
from tallyloom.streaming import agents as agent_streams
from tallyloom.streaming import chat as chat_streams
from tallyloom.streaming import enrichment as enrichment_streams
from tallyloom.streaming import research as research_streams
from tallyloom.streaming import search as search_streams
from tallyloom.streaming import text as text_streams

JOBS = {
    job.__name__: job
    for job in (
        names.name_message_job,
        archiving.text_archive_job,
        archiving.text_archive_hardened_job,
        archiving.archive_roundtrip,
        archiving.generated_chunk_lines,
        archiving.generated_text_job,
        archiving.generated_text_hardened_job,
        chunks.chunk_word_counts,
        chunks.batch_word_tally,
        chunks.strict_word_tally,
        chunks.merged_chunk_text,
        chunks.archive_line_index,
        chunks.heavy_chunk_report,
        chunks.chunk_delivery_audit,
        chunks.approx_chunk_size_quantiles,
        chunks.tolerant_row_step,
        documents.document_lines,
        documents.corpus_summary,
        documents.corpus_text_export,
        caches.chunk_result_cache,
        caches.batch_summary_cache,
        caches.daily_cache_refresh,
        caches.cached_function_job,
        caches.edited_code_rerun_job,
        enrichment.enrich_values_job,
        enrichment.enrich_ordered_gather,
        submissions.run_input_validation,
        submissions.entry_point_runs,
        submissions.nested_chunk_flatten,
        submissions.chat_request_ingest,
        research.prompt_batch_export,
        research.topic_brief_job,
        research.research_job,
        research.research_resume,
        research.research_trace_job,
        research.plan_topics,
        research.topic_findings,
        research.synthesis_prompts,
        research.research_html_reports,
        research.research_pending_prompts,
        research.research_answer_upsert,
        research_audits.research_run_costs,
        research_audits.plan_reply_audit,
        research_audits.shared_research_topics,
        completions.durable_completion_job,
        call_log.completion_retries,
        call_log.model_call_health,
        call_log.approx_distinct_prompts,
        call_log.approx_call_latency_quantiles,
        call_log.call_latency_model,
        calculator.calculator_agent_job,
        calculator.agent_transcripts,
        calculator.calculator_packaged_agent_job,
        calculator.agent_loop_resume,
        calculator.agent_pending_turns,
        calculator.tool_call_results,
        calculator.calculator_grounding_audit,
        tool_agents.function_tool_agent_job,
        tool_agents.object_argument_tool_job,
        tool_agents.agent_crash_replay_job,
        chat.docs_chat_job,
        chat.chat_dialogue_job,
        chat.chat_citation_audit,
        chat.chat_event_export,
        chat.chat_recent_memory,
        chat.conversation_memory,
        chat.conversation_sliding_memory,
        agent_audits.agent_step_budgets,
        agent_audits.tool_usage_report,
        search.doc_search,
        search.doc_hit_counts,
        search.search_query_coverage,
        search.stored_line_search,
        search.approx_frequent_searches,
        text_streams.stream_text_archive,
        enrichment_streams.stream_enrich_scores,
        research_streams.stream_reply_store,
        research_streams.stream_research_answers,
        search_streams.stream_doc_search,
        chat_streams.stream_chat_answers,
        chat_streams.stream_chat_memory,
        agent_streams.stream_agent_progress,
        live.live_batch_completion,
        live.live_research_job,
        live.live_calculator_agent,
        live.live_docs_chat,
    )
}


def equivalent_sql() -> dict[str, str]:
    """Return a DuckDB query over the input tables for each job with an exact SQL equivalent.

    The queries are used to cross-check results and live in ``sql`` directories next to the jobs.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("tallyloom.plans", "tallyloom.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }
