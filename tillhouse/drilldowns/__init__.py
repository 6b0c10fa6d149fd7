"""Ad hoc drill-down queries for exploring the warehouse data behind the reports."""
