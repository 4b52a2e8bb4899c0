"""DataFrame transforms shared by batch jobs, streaming jobs and replay."""
