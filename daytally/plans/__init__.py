"""Jobs: each query of the library as a function of a session and a table folder."""
