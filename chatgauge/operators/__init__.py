"""DataFrame transformations for the service, from directory pages to leaderboards."""
