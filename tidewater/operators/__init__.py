"""DataFrame -> DataFrame operators.  Each is a declarative plan of built-in
Spark expressions, so Catalyst prunes columns, pushes filters into scans and
plans partial (map-side) aggregation before every shuffle."""
