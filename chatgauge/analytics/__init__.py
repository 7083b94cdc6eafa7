"""Reports for operators, creators and advertisers, built on the service's tables."""
