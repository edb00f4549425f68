from tenorline.cli import main

main()
