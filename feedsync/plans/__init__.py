"""End-to-end jobs: import, change application, tag deletion, export and sync."""
