"""General table operators that know nothing of insurance."""
