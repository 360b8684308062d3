"""Jobs over the raw lake tables: warehouse models, reports, pipelines and loads."""
