"""Jobs for foot traffic, the largest table: ten pedestrian counts by sex and age group, per site and time."""
