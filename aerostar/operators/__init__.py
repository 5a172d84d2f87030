"""DataFrame operators of the lake: landing, flattening, staging, modelling,
incremental maintenance, data checks and reports."""
