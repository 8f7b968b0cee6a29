"""End-to-end jobs: views, reports, feed analyses, integrity checks, learning."""
