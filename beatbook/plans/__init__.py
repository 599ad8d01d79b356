"""The crime data mart: table definitions, load steps, audits and reports."""
