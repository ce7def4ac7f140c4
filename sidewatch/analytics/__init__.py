"""Drug safety analytics queries over the reports and the silver and gold tables."""
