"""Business logic: processed tables, marts, reports, growth and data checks."""
