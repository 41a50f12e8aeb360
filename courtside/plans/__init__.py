"""Jobs: compositions of operators over the input tables, one per report or stored table."""
