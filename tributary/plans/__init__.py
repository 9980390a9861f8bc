"""Named jobs: each takes a session, an input folder and its own parameters."""
