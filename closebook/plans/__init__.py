"""Jobs that chain the operators, write tables and serve named queries."""
