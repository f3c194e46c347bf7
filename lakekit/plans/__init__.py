"""End-to-end jobs.  Each job takes a session and the folder holding the raw tables, and
returns a DataFrame; writer jobs write under the shared root and return what they wrote."""
