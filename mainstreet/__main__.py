from mainstreet.cli import main

main()
