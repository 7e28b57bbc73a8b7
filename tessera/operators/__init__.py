"""DataFrame-to-DataFrame operators; each is a lazy plan, nothing is collected."""
