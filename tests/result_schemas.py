"""Expected output schema of each job. Downstream consumers depend on these schemas."""

RESULT_SCHEMAS = {
    "name_message_job": "run_id bigint, full_name string, name_length bigint, message string",
    "text_archive_job": (
        "batch_id bigint, chunks bigint, failed_chunks bigint, lines bigint, words bigint, "
        "first_line string"
    ),
    "text_archive_hardened_job": (
        "batch_id bigint, note string, failed_chunks bigint, reused_chunks bigint"
    ),
    "archive_roundtrip": "batch_id bigint, byte_count bigint, newlines bigint, checksum bigint",
    "generated_chunk_lines": "run_id bigint, chunk_no bigint, line_no bigint, line string",
    "generated_text_job": (
        "run_id bigint, chunks bigint, lines bigint, words bigint, word_counts array<bigint>, "
        "first_line string"
    ),
    "generated_text_hardened_job": (
        "run_id bigint, chunks bigint, failed_chunks bigint, reused_chunks bigint, lines bigint, "
        "words bigint, note string, first_line string"
    ),
    "chunk_word_counts": "chunk_id bigint, lines bigint, words bigint, error string",
    "batch_word_tally": (
        "batch_id bigint, word_counts array<bigint>, failed_chunk_ids array<bigint>, "
        "ok_chunks bigint, failed_chunks bigint"
    ),
    "strict_word_tally": (
        "batch_id bigint, status string, failed_chunk_id bigint, error string, words bigint"
    ),
    "merged_chunk_text": "chunk_id bigint, segment_no bigint, lines bigint, merged_text string",
    "archive_line_index": (
        "chunk_id bigint, line_no bigint, batch_id bigint, archive_line bigint, "
        "byte_offset bigint, byte_length bigint"
    ),
    "heavy_chunk_report": (
        "chunk_id bigint, batch_id bigint, lines bigint, words bigint, byte_count bigint, "
        "line_share double, size_rank bigint"
    ),
    "chunk_delivery_audit": (
        "chunk_id bigint, batch_id bigint, lines bigint, null_lines bigint, repeated_rows bigint, "
        "missing_lines bigint, status string"
    ),
    "approx_chunk_size_quantiles": (
        "measure string, percentile int, chunk_size bigint, largest bigint"
    ),
    "tolerant_row_step": (
        "chunk_id bigint, line_no bigint, words bigint, error string, attempts bigint"
    ),
    "document_lines": "doc_id bigint, line_no bigint, line string, words bigint",
    "corpus_summary": "chunks bigint, lines bigint, words bigint, note string, first_line string",
    "corpus_text_export": "lines bigint, byte_count bigint, checksum bigint",
    "chunk_result_cache": (
        "chunk_id bigint, outcome string, computed_by bigint, words bigint, fingerprint string"
    ),
    "batch_summary_cache": (
        "batch_id bigint, computed_by bigint, reused boolean, chunks bigint, lines bigint, "
        "words bigint"
    ),
    "daily_cache_refresh": (
        "run_date date, hits bigint, code_misses bigint, input_misses bigint, failed bigint, "
        "stored_results bigint"
    ),
    "enrich_values_job": "run_id bigint, pos bigint, domain string, score double",
    "enrich_ordered_gather": "run_id bigint, enriched bigint, scores array<double>",
    "run_input_validation": "submission_id bigint, entry string, verdict string",
    "entry_point_runs": (
        "submission_id bigint, entry string, accepted boolean, scores array<double>, "
        "word_counts array<bigint>"
    ),
    "nested_chunk_flatten": (
        "submission_id bigint, chunk_no bigint, line_no bigint, merged_no bigint, line string"
    ),
    "chat_request_ingest": (
        "submission_id bigint, message_no bigint, role string, content string, is_new boolean"
    ),
    "prompt_batch_export": (
        "prompt_sha256 string, stage string, prompt string, requests bigint, first_run_id bigint"
    ),
    "topic_brief_job": "run_id bigint, topic string, status string, answer string",
    "research_job": (
        "run_id bigint, question string, status string, topics array<string>, answer string"
    ),
    "research_resume": "step_name string, items bigint, failures bigint, restored boolean",
    "plan_topics": "run_id bigint, topics array<string>, listed bigint, error string",
    "topic_findings": (
        "run_id bigint, pos bigint, topic string, prompt string, finding string, error string"
    ),
    "synthesis_prompts": (
        "run_id bigint, pairs bigint, complete boolean, notes string, prompt string"
    ),
    "research_html_reports": "run_id bigint, sections bigint, html string",
    "research_pending_prompts": (
        "prompt_sha256 string, stage string, prompt string, waiting_runs bigint, "
        "failed_calls bigint"
    ),
    "research_answer_upsert": (
        "question string, run_id bigint, topics array<string>, answer string, "
        "answered_runs bigint"
    ),
    "research_run_costs": (
        "run_id bigint, calls bigint, input_tokens bigint, output_tokens bigint, "
        "serial_ms bigint, parallel_ms bigint"
    ),
    "plan_reply_audit": "model_name string, verdict string, calls bigint, call_share double",
    "shared_research_topics": (
        "topic string, runs bigint, questions bigint, saved_calls bigint, saved_tokens bigint"
    ),
    "completion_retries": (
        "prompt_sha256 string, status string, attempts bigint, call_id bigint, reply string, "
        "error string"
    ),
    "model_call_health": (
        "call_date date, model_name string, calls bigint, failed_calls bigint, slow_calls bigint, "
        "avoidable_calls bigint, tokens bigint, avoidable_tokens bigint"
    ),
    "approx_distinct_prompts": "call_date date, prompts bigint, prompts_so_far bigint",
    "approx_call_latency_quantiles": (
        "model_name string, percentile int, calls bigint, latency_ms bigint"
    ),
    "call_latency_model": (
        "call_id bigint, model_name string, latency_ms bigint, expected_ms double"
    ),
    "calculator_agent_job": (
        "run_id bigint, status string, answer string, turns bigint, tool_calls bigint, "
        "last_result double"
    ),
    "agent_transcripts": (
        "run_id bigint, message_no bigint, role string, content string, "
        "tool_use_ids array<string>, results array<double>"
    ),
    "calculator_packaged_agent_job": (
        "run_id bigint, summary string, error string, answer string, attempts bigint, "
        "tool_calls bigint, failed_calls bigint"
    ),
    "agent_loop_resume": (
        "run_id bigint, open_at_stop boolean, turns_before bigint, turns_after bigint, "
        "status string, answer string, results array<double>"
    ),
    "tool_call_results": (
        "run_id bigint, step bigint, block_no bigint, tool_use_id string, tool string, "
        "result double, error string"
    ),
    "calculator_grounding_audit": (
        "run_id bigint, last_result double, stated double, verdict string"
    ),
    "docs_chat_job": (
        "run_id bigint, conv_id bigint, summary string, error string, attempts bigint, "
        "charts array<string>, code string, doc_ids array<bigint>, memory_messages bigint"
    ),
    "chat_citation_audit": (
        "run_id bigint, searches bigint, retrieved_docs bigint, cited_doc_ids array<bigint>, "
        "verdict string"
    ),
    "chat_event_export": (
        "run_id bigint, event_no bigint, conv_id bigint, kind string, tool string, payload string"
    ),
    "chat_recent_memory": (
        "run_id bigint, conv_id bigint, memory array<struct<role:string,content:string>>"
    ),
    "conversation_memory": (
        "conv_id bigint, message_no bigint, message string, "
        "memory array<struct<role:string,content:string>>"
    ),
    "conversation_sliding_memory": (
        "conv_id bigint, message_no bigint, message string, "
        "memory array<struct<role:string,content:string>>"
    ),
    "agent_step_budgets": (
        "agent string, budget bigint, answered bigint, no_reply bigint, exhausted bigint, "
        "turns bigint"
    ),
    "tool_usage_report": "agent string, tool string, outcome string, calls bigint, runs bigint",
    "doc_search": "search_id bigint, hit_no bigint, doc_id bigint, title string, body string",
    "doc_hit_counts": "doc_id bigint, times_returned bigint, times_first bigint, needles bigint",
    "search_query_coverage": (
        "needle string, searches bigint, matching_docs bigint, title_docs bigint, "
        "first_doc_id bigint"
    ),
    "stored_line_search": (
        "needle string, hit_no bigint, chunk_id bigint, line_no bigint, line string"
    ),
    "approx_frequent_searches": "needle string, searches bigint",
    "stream_text_archive": "batch_id bigint, chunks_seen bigint, lines bigint, words bigint",
    "stream_enrich_scores": (
        "run_id bigint, enriched bigint, finite_scores bigint, min_score double, max_score double"
    ),
    "stream_reply_store": "prompt_sha256 string, call_id bigint, model_name string, reply string",
    "stream_research_answers": (
        "run_id bigint, status string, findings array<struct<topic:string,finding:string>>, "
        "answer string"
    ),
    "stream_doc_search": "search_id bigint, doc_ids array<bigint>, titles array<string>",
    "stream_chat_answers": (
        "run_id bigint, conv_id bigint, summary string, error string, attempts bigint, "
        "doc_ids array<bigint>"
    ),
    "stream_chat_memory": (
        "conv_id bigint, messages bigint, memory array<struct<run_id:bigint,message:string>>"
    ),
    "stream_agent_progress": (
        "run_id bigint, status string, turns bigint, unused_replies bigint, tool_calls bigint, "
        "answer string"
    ),
    "chat_dialogue_job": (
        "run_id bigint, conv_id bigint, answer string, memory_entries bigint, "
        "memory_answers bigint, memory_bytes bigint, memory_checksum bigint"
    ),
    "function_tool_agent_job": (
        "agent string, run_id bigint, step bigint, block_no bigint, tool string, "
        "result_number double, result_docs array<struct<title:string,body:string>>, error string"
    ),
    "durable_completion_job": (
        "prompt_sha256 string, model_name string, reply string, error string, restored boolean"
    ),
    "cached_function_job": (
        "chunk_id bigint, line_no bigint, outcome string, result string, error string, "
        "attempts bigint"
    ),
    "agent_pending_turns": (
        "run_id bigint, message_no bigint, block_no bigint, next_step bigint, role string, "
        "type string, text string, id string, name string, input string, result double"
    ),
    "edited_code_rerun_job": (
        "execution bigint, step_name string, items bigint, failures bigint, reused bigint, "
        "computed bigint, total bigint"
    ),
    "agent_crash_replay_job": (
        "run_id bigint, step bigint, call_no bigint, reply_text string, tool string, "
        "result double, error string, restored boolean"
    ),
    "research_trace_job": (
        "run_id bigint, span string, parent string, input string, output string, error string"
    ),
    "object_argument_tool_job": (
        "submission_id bigint, entry string, faults array<string>, error string, "
        "history array<struct<role:string,content:string>>, "
        "summary struct<chunks:bigint,lines:bigint,words:bigint>"
    ),
}

# The crash point is unspecified, so ``test_durable_calls`` checks its invariants instead.
CRASHING_JOBS = ("durable_completion_job", "agent_crash_replay_job")


def drop_nondeterministic_columns(job_name: str, df):
    """Drop the columns whose values are implementation-defined."""
    return df.drop("fingerprint", *["restored"] * (job_name in CRASHING_JOBS))


def format_schema(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))
