"""DataFrame-to-DataFrame steps of the funnel report and the audits built on them."""
