"""Jobs: operators wired to the tables of a warehouse folder."""
