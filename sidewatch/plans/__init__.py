"""The batch jobs that build and maintain the silver and gold tables."""
