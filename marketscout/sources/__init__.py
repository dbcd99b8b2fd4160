"""Reading the raw and staged inputs, writing staged tables and marts."""
