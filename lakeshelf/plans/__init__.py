"""The bookstore jobs as batch plans: order hops and reports, customers, catalog, book changes,
version jobs and file loads."""
