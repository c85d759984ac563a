"""Tables persisted between runs, and the jobs that load and update them."""
