"""Activity and audience metrics per city: the zone mart, rankings, cohorts and reach."""
