"""Writers for reports and profiles: SQL tables, JSON, text lines, the profile store."""
