"""DataFrame operators of the opportunity pipeline, one module per stage."""
