"""DataFrame-to-DataFrame transforms. None of them opens a source or starts a query,
so the same code serves batch jobs and, where Spark allows, streaming jobs."""
