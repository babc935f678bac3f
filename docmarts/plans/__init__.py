"""Jobs: staging loads, marts, end-to-end refreshes and analytics."""
