"""End-to-end jobs. Each public function named after a query takes a
SparkSession and the folder holding the input tables, and returns the
result as a DataFrame; tables and models it writes go to the session's
shared work folder."""
