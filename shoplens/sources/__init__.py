"""Where data comes from and goes to: tables, text drops, warehouse, JDBC, topic."""
