"""Readers and writers: stored tables, warehouse tables, topic records,
landed feed lines and the sinks the jobs write to."""
