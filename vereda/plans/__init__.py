"""End-to-end pipelines: the multi-phase full refresh and the incremental refresh."""
