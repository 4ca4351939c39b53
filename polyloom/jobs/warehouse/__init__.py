"""Jobs that load tables, transfer them between systems and maintain their rollups."""
