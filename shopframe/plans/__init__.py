"""Shop jobs: reads over whole tables and change jobs over the request log."""
