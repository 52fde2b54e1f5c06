"""DataFrame operators over parsed requests, sites and reports."""
