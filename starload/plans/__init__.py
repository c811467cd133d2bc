"""Load pipelines and runnable jobs over a warehouse folder."""
