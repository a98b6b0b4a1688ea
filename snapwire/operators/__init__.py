"""DataFrame steps: conform, encode and decode, frame checks, routing, receipt reports, snapshot profiles, contract jobs."""
