"""Jobs that compose operators into pipelines and commit the results to a store."""
