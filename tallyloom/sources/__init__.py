"""Data sources and sinks: input tables, stored tables, archives and model clients."""
