"""Output sinks: typed warehouse tables and newline-delimited JSON exports."""
