"""DataFrame plans that apply the business rules to derive the course offer and roster from the inputs."""
