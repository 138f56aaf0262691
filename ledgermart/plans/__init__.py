"""Plans that assemble operators into marts, reports and analytics."""
