"""DataFrame operators: decode, flatten, derive, merge, report, audit and monitor."""
