"""Writers: partitioned files, the warehouse tables and streaming sinks."""
