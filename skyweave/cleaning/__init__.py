"""From a raw release to six clean tables and four review tables, and audits of what that does."""
