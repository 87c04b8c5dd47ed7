"""Writers for reports, plain tables and tables that are updated in place."""
